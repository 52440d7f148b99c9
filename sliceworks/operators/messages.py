"""Log template mining, based on how often each token occurs at the same position.

No predefined templates are needed. All steps are counts and joins over distinct texts, so messages are
never compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from sliceworks.functions.text import split_lines
from sliceworks.operators.joins import skew_join, with_group_size
from sliceworks.workspace import materialize

WILDCARD = "<*>"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_#]++"


def extract_line_templates(lines: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return the ``template`` of each distinct ``line``, with variable tokens replaced by wildcards.

    Lines with the same punctuation and spacing have the same shape. A token's support is the number of
    lines of that shape with that token at that position. Constant tokens have about the same support as most
    tokens in their line. A token is variable if its line's median support is at least ``min_variants`` times its own.
    """
    shape = xxhash64(regexp_replace("line", _WORD_PATTERN, "w")).alias("shape")
    tokens = lines.select(
        md5("line").alias("line_id"),
        shape,
        posexplode(regexp_extract_all("line", lit(_WORD_PATTERN), 0)).alias(
            "place", "word"
        ),
    )
    tokens_with_support = with_group_size(tokens, ["shape", "place", "word"], "support")
    per_line = tokens_with_support.groupBy("line_id").agg(
        sort_array(collect_list(struct("place", "word", "support"))).alias("words"),
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY support)").alias("usual"),
    )
    masked_tokens = transform(
        "words",
        lambda token: when(
            token.support * min_variants <= col("usual"), WILDCARD
        ).otherwise(token.word),
    )
    segments = zip_with(
        split("line", _WORD_PATTERN),
        masked_tokens,
        lambda sep, token: concat_ws("", sep, token),
    )
    template = coalesce(array_join(segments, ""), "line").alias("template")
    return lines.join(per_line, md5("line") == col("line_id"), "left").select(
        "line", template
    )


def extract_cause_templates(messages: DataFrame, min_variants: int = 3) -> DataFrame:
    """For each distinct ``text``, return the ``template`` of the line that best identifies its cause.

    Every line of a text is a candidate. Templates that also occur as a whole message rank first. Ties go to
    the template found in the fewest template combinations, which deprioritizes stack frames and other
    boilerplate, and then to the earliest line. A blank text gets an empty template.
    """
    lines = materialize(
        messages.select(
            md5("text").alias("text_id"),
            posexplode(split_lines("text")).alias("line_no", "line"),
        )
        .withColumn("line", trim("line"))
        .filter("line <> ''")
    )
    occurrences = materialize(
        skew_join(
            lines,
            extract_line_templates(lines.select("line").distinct(), min_variants),
            ["line"],
        )
        .groupBy("text_id", "template")
        .agg(F.min("line_no").alias("line_no"))
    )
    combinations = occurrences.groupBy("text_id").agg(
        sort_array(collect_list("template")).alias("templates")
    )
    template_stats = (
        combinations.select("templates")
        .distinct()
        .select(
            explode("templates").alias("template"),
            (size("templates") > 1).alias("accompanied"),
        )
        .groupBy("template")
        .agg(
            bool_and("accompanied").alias("never_alone"),
            count("*").alias("n_combinations"),
        )
    )
    best_template = min_by(
        "template", struct("never_alone", "n_combinations", "line_no")
    ).alias("template")
    causes = (
        skew_join(occurrences, template_stats, ["template"])
        .groupBy("text_id")
        .agg(best_template)
    )
    messages_with_cause = messages.join(causes, md5("text") == col("text_id"), "left")
    return messages_with_cause.select(
        "text", coalesce("template", lit("")).alias("template")
    )
