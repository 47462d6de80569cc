"""Model inference over DataFrames: batched, loaded once per Python worker, Arrow transport.

- ``ModelScorer`` wraps any text classifier as a sentiment scorer for ``classify_sentiment``:
  an iterator Pandas UDF loads the model once per worker process and scores whole Arrow
  batches. Empty texts are masked before the model is called; if a batch raises, it is scored
  again row by row and only the failing rows get no verdict (``neutre``).
- ``embed_text`` adds a sentence vector per row through ``predict_batch_udf``.
- ``onnx_text_classifier`` and ``onnx_text_encoder`` build loaders for caller-supplied ONNX
  models and tokenizer files; ``hashing_encoder`` and ``lexicon_classifier`` are small
  deterministic stand-ins for pipelines and tests.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.sentiment import LEXICON
from threadlens.functions.text import TEXT_LIMIT

_MODELS: dict = {}
SCORE_TYPE = T.StructType([T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())])


def _load_once(key, loader):
    model = _MODELS.get(key)
    if model is None:
        model = _MODELS[key] = loader()
    return model


class ModelScorer:
    """Sentiment scorer backed by a text classifier.

    ``loader()`` runs once per Python worker and returns ``predict(texts: list[str]) ->
    list[tuple[label, score]]``. Texts are cut to ``limit`` characters before prediction.
    """

    def __init__(self, loader: Callable, name: str, limit: int = TEXT_LIMIT):
        self.loader = loader
        self.name = f"{name}-{uuid.uuid4().hex}"  # models of one name stay apart on the workers
        self.limit = limit

    def udf(self):
        loader, name, limit = self.loader, self.name, self.limit

        def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            import math

            predict = _load_once(name, loader)
            for texts in batches:
                labels = [None] * len(texts)
                scores = [math.nan] * len(texts)
                todo = [i for i, t in enumerate(texts) if isinstance(t, str) and t != ""]
                inputs = [texts.iloc[i][:limit] for i in todo]
                try:
                    results = list(predict(inputs)) if inputs else []
                except Exception:
                    results = []
                    for text in inputs:
                        try:
                            results.append(predict([text])[0])
                        except Exception:
                            results.append((None, math.nan))
                for i, (label, score) in zip(todo, results):
                    labels[i], scores[i] = label, float(score) if score is not None else math.nan
                yield pd.DataFrame({"label": pd.Series(labels, dtype=object), "score": pd.Series(scores, dtype="float64")})

        return F.pandas_udf(score_batches, SCORE_TYPE).asNondeterministic()

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        # One inference node: the UDF result is materialised once and unpacked afterwards.
        scored = df.withColumn("_model", self.udf()(F.col(text_col)))
        return scored.withColumns({"_label": F.col("_model.label"), "_score": F.col("_model.score")}).drop("_model")


def lexicon_classifier(lexicon: dict[str, int] = LEXICON):
    """A loader for a word-weight classifier with the model interface (POSITIVE/NEGATIVE/NEUTRAL
    and a logistic confidence); useful to run the batched model path without model files."""

    def load():
        import math

        pattern = re.compile(r"(?<![A-Za-z])(" + "|".join(sorted(lexicon)) + r")(?![A-Za-z])", re.IGNORECASE | re.ASCII)

        def predict(texts):
            out = []
            for text in texts:
                z = sum(lexicon[m.lower()] for m in pattern.findall(text))
                label = "POSITIVE" if z > 0 else "NEGATIVE" if z < 0 else "NEUTRAL"
                out.append((label, 1.0 / (1.0 + math.exp(-abs(z)))))
            return out
        return predict
    return load


def onnx_text_classifier(model_path: str, tokenizer_path: str, labels=("NEGATIVE", "POSITIVE"), max_tokens: int = 512):
    """A loader for a sequence-classification model exported to ONNX (inputs ``input_ids`` and
    ``attention_mask``, output logits) with a ``tokenizers`` JSON file."""

    def load():
        import numpy as np
        import onnxruntime as ort
        from tokenizers import Tokenizer

        session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding()
        wanted = {i.name for i in session.get_inputs()}

        def predict(texts):
            encoded = tokenizer.encode_batch(list(texts))
            feed = {"input_ids": np.array([e.ids for e in encoded], dtype=np.int64),
                    "attention_mask": np.array([e.attention_mask for e in encoded], dtype=np.int64)}
            logits = session.run(None, {k: v for k, v in feed.items() if k in wanted})[0]
            probs = np.exp(logits - logits.max(axis=1, keepdims=True))
            probs /= probs.sum(axis=1, keepdims=True)
            best = probs.argmax(axis=1)
            return [(labels[j], float(probs[i, j])) for i, j in enumerate(best)]
        return predict
    return load


def hashing_encoder(dim: int = 64):
    """A loader for a deterministic bag-of-words encoder: lower-cased word tokens hashed into
    ``dim`` signed buckets, L2-normalised. Stable across processes (xxhash, not ``hash``)."""

    def load():
        import numpy as np
        import xxhash

        token = re.compile(r"\w+", re.UNICODE)

        def encode(texts):
            out = np.zeros((len(texts), dim), dtype=np.float32)
            for i, text in enumerate(texts):
                for word in token.findall(str(text).lower()):
                    h = xxhash.xxh64_intdigest(word)
                    out[i, h % dim] += 1.0 if (h >> 63) == 0 else -1.0
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)
        return encode
    return load


def onnx_text_encoder(model_path: str, tokenizer_path: str, max_tokens: int = 384):
    """A loader for a sentence encoder exported to ONNX (mean-pooled last hidden state)."""

    def load():
        import numpy as np
        import onnxruntime as ort
        from tokenizers import Tokenizer

        session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding()
        wanted = {i.name for i in session.get_inputs()}

        def encode(texts):
            encoded = tokenizer.encode_batch([str(t) for t in texts])
            ids = np.array([e.ids for e in encoded], dtype=np.int64)
            mask = np.array([e.attention_mask for e in encoded], dtype=np.int64)
            hidden = session.run(None, {k: v for k, v in {"input_ids": ids, "attention_mask": mask}.items() if k in wanted})[0]
            pooled = (hidden * mask[..., None]).sum(axis=1) / np.maximum(mask.sum(axis=1, keepdims=True), 1)
            return (pooled / np.linalg.norm(pooled, axis=1, keepdims=True)).astype(np.float32)
        return encode
    return load


def embed_text(df: DataFrame, text_col: str, encoder_loader: Callable, out_col: str = "embedding",
               batch_size: int = 256, double: bool = False) -> DataFrame:
    """Add ``out_col``: the encoder's vector for ``text_col``, computed in batches on the workers
    with the encoder loaded once per worker (``predict_batch_udf``). The vector is null where the encoder
    gives NaN, which says that it can't tell anything about the text. ``double`` keeps 64-bit values."""
    from pyspark.ml.functions import predict_batch_udf

    def make_predict_fn():
        encode = encoder_loader()

        def predict(texts):
            return encode([("" if t is None else str(t)) for t in texts])
        return predict

    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType() if double else T.FloatType()), batch_size=batch_size)
    found = df.withColumn(out_col, udf(F.coalesce(F.col(text_col), F.lit(""))))
    return found.withColumn(out_col, F.when(~F.isnan(F.get(out_col, F.lit(0))), F.col(out_col)))
