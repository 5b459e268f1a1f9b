"""Remove boilerplate lines with a log-template tree, using only Spark SQL functions.

As in Drain (He, Zhu, Zheng and Lyu, 2017), obvious variables are masked, and a fixed-depth tree assigns each line to
a leaf by its token count and leading tokens. Drain then merges a leaf's lines sequentially. This implementation uses
frequency counts instead, so it is order-independent: a token is a variable field if its document frequency at that
leaf and position is low relative to the rest of its line. Each level of the tree is part of a grouping key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    ROW_KEY,
    bind,
    doc_id,
    to_keyed_rows,
    row_key,
    text_or_empty,
    unpack_with_text,
)
from tillhouse.llm.runtime import materialize
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.operators.key_filter import BloomFilter

WILDCARD = "<*>"
_POSITION_KEY = [*ROW_KEY, "line_no"]
_LINE_KEY = ["leaf", "line_hash"]
_TEMPLATE_KEY = ["leaf", "template_hash"]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Template tree settings and thresholds for recurring templates.

    A line is generalised only if at least a `similarity` fraction of its tokens, and at least `min_constants`, remain
    constant. Otherwise it is its own template. A template recurs if it appears in at least `min_documents` distinct
    texts. Leaves are split across tasks in partitions of about `part_lines` lines, which never affects the result.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_constants: int = 4
    min_documents: int = 3
    part_lines: int = 128


def deduplicate_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Return each row's `doc_id`, `text` with recurring lines removed, original `n_lines`, and `n_dropped`.

    Lines are split on line feeds and tokens on ASCII whitespace. With `keep_first`, the document with the smallest id
    (nulls last) keeps a template's lines, so no content is removed from the corpus entirely. Exact duplicates and
    repeated rows count as one text and get the same result. Blank lines and null texts are preserved. Long lines are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    joined_df = docs.select(doc_id(), *row_key(), "text").join(
        _find_lines_to_drop(docs, tree, keep_first), ROW_KEY, "left"
    )
    n_line_feeds = octet_length("text") - octet_length(replace(col("text"), lit("\n")))
    return joined_df.select(
        "doc_id",
        _remove_lines(col("text"), col("dropped")).alias("text"),
        coalesce(n_line_feeds + 1, lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines as in `deduplicate_lines`, keeping all columns and dropping rows that lose all their words."""
    joined_df = to_keyed_rows(docs).join(
        _find_lines_to_drop(docs, tree, keep_first), ROW_KEY, "left"
    )
    n_non_blank_lines = size(F.filter(split("row.text", "\n"), _has_token))
    joined_df = joined_df.filter(
        col("dropped").isNull() | (size("dropped") < n_non_blank_lines)
    )
    return unpack_with_text(joined_df, _remove_lines(col("row.text"), col("dropped")))


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each recurring `template` and the number of distinct texts containing it (`documents`)."""
    occurrences_df = _find_candidate_lines(docs, tree)
    templates_df = _extract_templates(docs, occurrences_df, tree)
    recurring_df = _filter_recurring(
        _match_lines_to_templates(occurrences_df, templates_df), tree
    )
    template_texts_df = templates_df.select(*_TEMPLATE_KEY, "template").distinct()
    return recurring_df.join(template_texts_df, _TEMPLATE_KEY).select(
        "template", "documents"
    )


def _find_lines_to_drop(
    docs: DataFrame, tree: TemplateTreeConfig, keep_first: bool
) -> DataFrame:
    """Return the line numbers to remove (`dropped`) for each affected document."""
    occurrences_df = _find_candidate_lines(docs, tree)
    matches_df = _match_lines_to_templates(
        occurrences_df, _extract_templates(docs, occurrences_df, tree)
    )
    dropped_df = lookup_join(
        matches_df, _filter_recurring(matches_df, tree), _TEMPLATE_KEY, weight="uses"
    )
    if keep_first:
        dropped_df = dropped_df.filter(col("text_hash") != col("first.text_hash"))
    # Use a sort-merge join: this table grows with the corpus, and its compressed size poorly predicts broadcast cost.
    return materialize(
        dropped_df.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("dropped"))
    ).hint("merge")


def _find_candidate_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the hashes and positions of lines in leaves large enough to contain a recurring template."""
    masked_df = (
        _explode_lines(docs)
        .filter(_has_token(col("line")))
        .withColumn("line", _mask_variables(col("line")))
    )
    leaf = xxhash64(
        _count_tokens(col("line")), substring_index("line", " ", tree.leading_tokens)
    )
    occurrences_df = materialize(
        masked_df.select(
            *_POSITION_KEY, leaf.alias("leaf"), xxhash64("line").alias("line_hash")
        )
    )

    leaf_stats_df = occurrences_df.groupBy("leaf").agg(
        count("*").alias("leaf_lines"),
        (F.min("text_hash") != F.max("text_hash")).alias("is_shared"),
        (F.min("line_hash") != F.max("line_hash")).alias("is_mixed"),
    )
    candidate_leaves_df = leaf_stats_df.filter(
        (col("leaf_lines") >= tree.min_documents) & col("is_shared")
    ).drop("is_shared")
    return materialize(
        salted_join(occurrences_df, candidate_leaves_df, ["leaf"], weight="leaf_lines")
    )


def _extract_templates(
    docs: DataFrame, occurrences_df: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return the `template` of each distinct line that can recur, reading its text from its first occurrence."""
    variants_df = _count_occurrences(
        occurrences_df, [*_LINE_KEY, "is_mixed", "leaf_lines"]
    )
    variants_df = materialize(
        variants_df.select(
            "*", "first.*", monotonically_increasing_id().alias("variant")
        ).drop("first")
    )
    prefiltered_df = (
        BloomFilter(variants_df.select(*_POSITION_KEY))
        .candidates(_explode_lines(docs))
        .dropDuplicates(_POSITION_KEY)
    )
    lines_df = materialize(
        prefiltered_df.join(variants_df.hint("merge"), _POSITION_KEY)
        .withColumn("line", _mask_variables(col("line")))
        .drop(*_POSITION_KEY)
    )

    supported_df = lines_df.join(
        _compute_token_support(lines_df, tree), "variant", "left"
    )
    supported_df = supported_df.filter(
        col("supports").isNotNull() | (col("documents") >= tree.min_documents)
    )
    template = coalesce(
        _generalise_line(col("line"), col("supports"), tree), col("line")
    )
    templates_df = supported_df.select(*_LINE_KEY, "uses", template.alias("template"))
    return materialize(templates_df.withColumn("template_hash", xxhash64("template")))


def _compute_token_support(lines_df: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return the support (document count by leaf and position) of recurring tokens, for lines with enough of them.

    Lines are partitioned within their leaf before being tokenised, so tokens are never shuffled. Each partition of a
    large leaf also receives one extra row with the counts of its tokens in the other partitions.
    """

    def build_token_count(token: Column, position: Column) -> Column:
        return struct(xxhash64(position, token).alias("cell"), col("documents"))

    partition_key = ["leaf", "part"]
    n_partitions = ceil(col("leaf_lines") / tree.part_lines)
    mixed_df = lines_df.filter("is_mixed").withColumn(
        "part", pmod("line_hash", n_partitions)
    )
    token_counts = transform(split("line", " "), build_token_count)

    local_counts_df = mixed_df.filter(n_partitions > 1).select(
        *partition_key, inline(token_counts)
    )
    local_counts_df = materialize(
        local_counts_df.groupBy(*partition_key, "cell").agg(
            F.sum("documents").alias("own")
        )
    )
    totals_df = local_counts_df.groupBy("leaf", "cell").agg(
        F.sum("own").alias("total"), count("*").alias("parts")
    )
    shared_counts_df = salted_join(
        local_counts_df,
        totals_df.filter(col("parts") > 1),
        ["leaf", "cell"],
        weight="parts",
    )
    remote_counts = collect_list(
        struct("cell", (col("total") - col("own")).alias("documents"))
    ).alias("elsewhere")

    partitioned_df = mixed_df.unionByName(
        shared_counts_df.groupBy(*partition_key).agg(remote_counts),
        allowMissingColumns=True,
    ).repartition(*partition_key)
    partitioned_df = partitioned_df.withColumn(
        "needed", _required_constant_count(_count_tokens(col("line")), tree)
    )
    tokens = posexplode(coalesce("elsewhere", token_counts)).alias("position", "token")
    supports_df = (
        partitioned_df.select(*partition_key, "variant", "needed", tokens)
        .withColumn(
            "support",
            F.sum("token.documents").over(
                Window.partitionBy(*partition_key, "token.cell")
            ),
        )
        .filter(isnotnull("variant") & (col("support") >= tree.min_documents))
        .groupBy(*partition_key, "variant", "needed")
        .agg(collect_list(struct("support", "position")).alias("supports"))
    )
    return supports_df.filter(size("supports") >= col("needed")).select(
        "variant", "supports"
    )


def _generalise_line(
    line: Column, supports: Column, tree: TemplateTreeConfig
) -> Column:
    """Replace low-support tokens with wildcards. Return null if `supports` is null.

    A token is kept if its support exceeds half the line's k-th highest support, where k is the required constant count.
    """

    def build_template(tokens: Column) -> Column:
        baseline_support = get(
            sort_array(supports["support"], asc=False),
            _required_constant_count(size(tokens), tree) - 1,
        )
        constant_positions = bind(
            baseline_support,
            lambda baseline: F.filter(
                supports, lambda entry: 2 * entry["support"] > baseline
            )["position"],
        )
        constants = transform(
            constant_positions,
            lambda pos: struct(pos.alias("place"), get(tokens, pos).alias("token")),
        )
        variable_positions = array_except(
            sequence(lit(0), size(tokens) - 1), constant_positions
        )
        wildcards = transform(
            variable_positions,
            lambda pos: struct(pos.alias("place"), lit(WILDCARD).alias("token")),
        )
        return array_join(sort_array(concat(constants, wildcards))["token"], " ")

    return when(supports.isNotNull(), bind(split(line, " "), build_template))


def _required_constant_count(n_tokens: Column, tree: TemplateTreeConfig) -> Column:
    return greatest(ceil(n_tokens * tree.similarity), lit(tree.min_constants)).cast(
        "int"
    )


def _match_lines_to_templates(
    occurrences_df: DataFrame, templates_df: DataFrame
) -> DataFrame:
    matches_df = lookup_join(
        occurrences_df, templates_df.drop("template"), _LINE_KEY, weight="uses"
    )
    return materialize(matches_df.select(*_POSITION_KEY, *_TEMPLATE_KEY))


def _filter_recurring(matches_df: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    return _count_occurrences(matches_df, _TEMPLATE_KEY).filter(
        col("documents") >= tree.min_documents
    )


def _count_occurrences(occurrences_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's occurrence count (`uses`), distinct text count (`documents`) and `first` position."""
    first_position_aggs = F.min("row_id").alias("row_id"), F.min("line_no").alias(
        "line_no"
    )
    per_text_df = occurrences_df.groupBy(*keys, "text_hash").agg(
        count("*").alias("uses"), *first_position_aggs
    )
    return per_text_df.groupBy(*keys).agg(
        F.sum("uses").alias("uses"),
        count("*").alias("documents"),
        F.min(struct(*_POSITION_KEY)).alias("first"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    texts_df = docs.select(*row_key(), text_or_empty())
    return texts_df.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _count_tokens(masked_line: Column) -> Column:
    return octet_length(masked_line) - octet_length(replace(masked_line, lit(" "))) + 1


def _has_token(line: Column) -> Column:
    return line.rlike(r"[^ \t-\r]")


def _mask_variables(line: Column) -> Column:
    """Normalise whitespace and mask tokens containing a digit, "@" or "/". Skip masking if no letter would remain."""

    def mask_tokens(normalised_line: Column) -> Column:
        masked_line = regexp_replace(
            normalised_line, r"(?<![^ ])[^ 0-9@/]*+[0-9@/][^ ]*+", WILDCARD
        )
        return bind(
            masked_line,
            lambda masked: when(masked.rlike(r"\p{L}"), masked).otherwise(
                normalised_line
            ),
        )

    needs_rewrite = line.rlike(r"[0-9@/\t-\r]") | line.contains("  ")
    return when(
        needs_rewrite, bind(trim(regexp_replace(line, r"[ \t-\r]+", " ")), mask_tokens)
    ).otherwise(trim(line))


def _remove_lines(text: Column, dropped_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    return when(dropped_indices.isNull(), text).otherwise(
        bind(split(text, "\n"), join_remaining_lines)
    )
