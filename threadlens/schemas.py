"""Fixed schemas: the raw forum tables, the thread document and the two output tables.

Declared once here; readers, writers and table contracts all take them from this module.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMENT_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("is_submitter", T.BooleanType()),
])

POST_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("community", T.StringType()),
]

#: One post with the array of all its comments, as landed by the assembly stage.
THREAD = T.StructType(POST_FIELDS + [T.StructField("comments", T.ArrayType(COMMENT_FIELDS))])

#: A landed thread document as stored in the landing table (the thread plus its landing time).
LANDED_THREAD = T.StructType(THREAD.fields + [T.StructField("landed_at", T.TimestampType())])

RAW_POSTS = T.StructType(POST_FIELDS)

RAW_COMMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("is_submitter", T.BooleanType()),
])

COMMUNITIES = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("public_description", T.StringType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

TOPICS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_embedding", T.ArrayType(T.FloatType())),
])

MANIFESTS = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("all_communities", T.ArrayType(T.StringType())),
])

REPLY_TREES = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("replies", T.StringType()),
])

#: The posts output table, in column order; ``id`` is required.
POSTS_TABLE = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("post_date", T.TimestampType()),
    T.StructField("processing_time", T.TimestampType()),
])

#: The comments output table, in column order; ``post_id`` and ``comment_id`` are required.
COMMENTS_TABLE = T.StructType([
    T.StructField("post_id", T.StringType(), False),
    T.StructField("comment_id", T.StringType(), False),
    T.StructField("comment_author", T.StringType()),
    T.StructField("comment_body", T.StringType()),
    T.StructField("comment_score", T.LongType()),
    T.StructField("comment_date", T.TimestampType()),
    T.StructField("processing_time", T.TimestampType()),
    T.StructField("sentiment", T.StringType()),
])

TABLES = {
    "raw_posts": RAW_POSTS,
    "raw_comments": RAW_COMMENTS,
    "communities": COMMUNITIES,
    "topics": TOPICS,
    "manifests": MANIFESTS,
    "reply_trees": REPLY_TREES,
    "thread_docs": LANDED_THREAD,
}
