"""Parse and validate label uploads.

Each post is a JSON array of objects with a string `_id` and a 32-bit integer `cluster`.
Validation is all-or-nothing: one invalid element rejects the entire post.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.catalogue import KEY
from pantrylens.functions.sql import with_column_no_pushdown
from pantrylens.functions.strict_json import parse_records, get_json_string
from pantrylens.operators.merging import shuffle_join
from pantrylens.operators.ordering import with_lag

# Parse the key as a variant, because a string field would silently coerce numbers to strings.
PREDICTION_FIELD_TYPES = {KEY: "variant", "cluster": "int"}
POST_ORDER = ("received_at", "post_id", "position")


def decode_posts(posts_df: DataFrame) -> DataFrame:
    """Parse and validate each post (post_id, received_at, body).

    Adds `status` ('accepted', 'bad_element' or 'not_array'), `n_elements`, `n_bad`, `first_bad`
    and the parsed `predictions`. The `body` is retained only for rejected posts.
    """
    predictions = F.transform(
        parse_records(F.col("body"), PREDICTION_FIELD_TYPES),
        lambda record: F.struct(
            get_json_string(record[KEY]).alias(KEY), record["cluster"].alias("cluster")
        ),
    )
    invalid_positions = F.transform(
        "predictions",
        lambda label, position: F.when(
            label[KEY].isNull() | label["cluster"].isNull(), position
        ),
    )
    decoded_df = with_column_no_pushdown(
        posts_df, "predictions", predictions
    ).withColumn("bad", F.array_compact(invalid_positions))
    status = (
        F.when(F.col("predictions").isNull(), "not_array")
        .when(F.array_size("bad") > 0, "bad_element")
        .otherwise("accepted")
    )
    return decoded_df.select(
        "post_id",
        "received_at",
        status.alias("status"),
        F.array_size("predictions").alias("n_elements"),
        F.array_size("bad").alias("n_bad"),
        F.get("bad", 0).alias("first_bad"),
        "predictions",
        F.when(status != "accepted", F.col("body")).alias("body"),
    )


def accepted_predictions(decoded_df: DataFrame) -> DataFrame:
    """Explode accepted posts into rows (post_id, received_at, position, _id, cluster)."""
    return (
        decoded_df.filter("status = 'accepted'")
        .select(
            "post_id",
            "received_at",
            F.posexplode("predictions").alias("position", "label"),
        )
        .select("post_id", "received_at", "position", "label.*")
    )


def rejected_posts(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected posts as rows (post_id, received_at, reason, first_bad, body)."""
    return decoded_df.filter("status != 'accepted'").select(
        "post_id", "received_at", F.col("status").alias("reason"), "first_bad", "body"
    )


def audit_posts(posts_df: DataFrame) -> DataFrame:
    """Return one row (post_id, status, n_elements, n_bad, first_bad) per distinct post."""
    audit_df = decode_posts(posts_df).select(
        "post_id", "status", "n_elements", "n_bad", "first_bad"
    )
    return audit_df.distinct()


def build_change_log(posts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Build the change log that results from applying the posts to `labels_df` in order.

    Returns one row (post_id, position, _id, old_cluster, new_cluster, action) per accepted
    element, where the action is 'insert', 'update' or 'unchanged'.
    """
    writes_df = accepted_predictions(decode_posts(posts_df)).distinct()
    writes_df = writes_df.withColumnRenamed("cluster", "new_cluster")
    lagged_df = with_lag(writes_df, KEY, POST_ORDER, "new_cluster", "old_cluster")
    old = F.col("old_cluster")
    new = F.col("new_cluster")
    # Only a product's first write needs the stored label, so each join key appears only once.
    stored_df = labels_df.select(KEY, F.col("cluster").alias("old_cluster"))
    first_writes_df = shuffle_join(
        lagged_df.filter(old.isNull()).drop("old_cluster"), stored_df, KEY, "left"
    )
    action = (
        F.when(old.isNull(), "insert").when(old != new, "update").otherwise("unchanged")
    )
    return first_writes_df.unionByName(lagged_df.filter(old.isNotNull())).select(
        "post_id", "position", KEY, old, new, action.alias("action")
    )
