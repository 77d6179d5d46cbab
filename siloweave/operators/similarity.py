"""An exact string similarity self-join on edit distance.

If a text is split into ``k + 1`` segments, any text within ``k`` edits contains one of them
unchanged at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts are
therefore bucketed by segment and compared only within a bucket.

A common segment, such as a company suffix, would need a quadratic number of comparisons. Removing
the shared segment from two texts keeps them within ``k`` edits, so oversized buckets are split
again on the remaining text until every bucket is small. No candidate is ever dropped.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein, xxhash64

from siloweave.operators.joins import lookup_join
from siloweave.storage import materialize


def find_similar_text_pairs(
    texts: DataFrame, max_distance: int, max_comparisons: int = 10_000
) -> DataFrame:
    """Find all unique pairs of distinct ``text`` values within ``max_distance`` edits.

    Returns ``text``, ``other`` and ``distance``. Buckets that need more than ``max_comparisons``
    comparisons are split, which affects performance but not the result.
    """
    final_buckets = []
    texts = texts.select("text").distinct().withColumn("text_id", xxhash64("text"))
    bucketed = _bucket_by_length(texts, max_distance)
    while True:
        bucketed = materialize(_split_buckets(bucketed, max_distance), "segments")
        oversized = materialize(
            _find_oversized_buckets(bucketed, max_distance, max_comparisons), "crowded"
        )
        if oversized.isEmpty():
            final_buckets.append(bucketed)
            break
        final_buckets.append(lookup_join(bucketed, oversized, ["bucket"], "left_anti"))
        bucketed = lookup_join(bucketed, oversized, ["bucket"], "left_semi")

    candidates = _find_candidate_pairs(
        reduce(DataFrame.unionByName, final_buckets), max_distance
    )
    return (
        candidates.join(texts, "text_id")
        .join(texts.toDF("other", "other_id"), "other_id")
        .filter(
            "length(text) < length(other) OR (length(text) = length(other) AND text < other)"
        )
        .select(
            "text",
            "other",
            levenshtein("text", "other", max_distance).alias("distance"),
        )
        .filter("distance > 0")
    )


def _find_candidate_pairs(df: DataFrame, max_distance: int) -> DataFrame:
    """Return hash pairs of texts that share a bucket and have remainders within ``max_distance``.

    Rows store a hash and the remaining text instead of the full text, so long texts are compared
    in full only once per pair. Hash collisions can only add candidates.
    """
    anchors = df.filter("is_anchor").select("bucket", "text_id", "rest")
    probes = (
        df.filter("NOT is_anchor")
        .select(anchors.columns)
        .toDF("bucket", "other_id", "other")
    )
    return (
        lookup_join(probes, anchors, ["bucket"])
        .filter(levenshtein("rest", "other", max_distance) >= 0)
        .select("text_id", "other_id")
        .distinct()
    )


def _bucket_by_length(texts: DataFrame, max_distance: int) -> DataFrame:
    """Emit an anchor row at each text's length and probe rows 0 to ``max_distance`` below it."""
    roles = [
        "(true, 0)",
        *(f"(false, {length_diff})" for length_diff in range(max_distance + 1)),
    ]
    return (
        texts.selectExpr(
            "*", f"inline(array({', '.join(roles)})) AS (is_anchor, surplus)"
        )
        .filter("length(text) >= surplus")
        .selectExpr(
            "*", "text AS rest", "CAST(length(text) - surplus AS BIGINT) AS bucket"
        )
    )


def _split_buckets(df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each row into one sub-bucket per segment, removing that segment from ``rest``.

    ``surplus`` is the length difference between a probe and the anchors in its bucket. In any
    match, some segment with index ``part`` has at most ``part`` edits before it and the remaining
    edits after it, which bounds how far its position can shift.
    """
    num_segments = max_distance + 1
    edits_after = f"({max_distance} - part)"
    min_shift = f"greatest(-part, surplus - {edits_after})"
    max_shift = f"least(part, surplus + {edits_after})"
    shifts = f"IF(is_anchor, array(0), sequence({min_shift}, {max_shift}))"
    return (
        df.selectExpr("*", f"explode(sequence(0, {max_distance})) AS part")
        .selectExpr("*", f"explode({shifts}) AS shift")
        .selectExpr(
            "*",
            f"CAST((length(rest) - surplus) * part div {num_segments} + shift AS INT) AS start",
            f"CAST((length(rest) - surplus) * (part + 1) div {num_segments} + shift AS INT) AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .selectExpr(
            "text_id",
            "is_anchor",
            "surplus",
            "concat(left(rest, start), substr(rest, stop + 1)) AS rest",
            "xxhash64(bucket, part, substr(rest, start + 1, stop - start)) AS bucket",
        )
    )


def _find_oversized_buckets(
    df: DataFrame, max_distance: int, max_comparisons: int
) -> DataFrame:
    """Return the buckets that exceed ``max_comparisons`` and would benefit from another split.

    Anchors with at most ``max_distance`` characters remaining all match each other, so splitting
    their buckets would not eliminate any comparisons.
    """
    return (
        df.groupBy("bucket")
        .agg(
            expr(
                "double(count_if(is_anchor)) * count_if(NOT is_anchor) AS comparisons"
            ),
            expr("min(length(rest) - surplus) AS characters"),
        )
        .filter(
            (col("comparisons") > max_comparisons) & (col("characters") > max_distance)
        )
        .select("bucket")
    )
