"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    col,
    collect_list,
    collect_set,
    decode,
    equal_null,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    length,
    levenshtein,
    lit,
    lower,
    lpad,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    document_key,
    unique_column_name,
    join_document_results,
)
from tallyhouse.llm.components import (
    connected_components,
    merge_components,
    with_component_id,
)
from tallyhouse.llm.edit_keys import (
    COMMON_FLAG,
    HASH_BITS,
    GramKeys,
    merge_sketches,
    may_be_similar,
    build_sketches,
)
from tallyhouse.llm.simhash import PigeonholeKeys, distance, fingerprints
from tallyhouse.llm.staging import StagedTable, store
from tallyhouse.sources.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Letters, marks and digits. Listing a-z first skips the Unicode category lookup for most characters.
WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"
# Code points above the Basic Multilingual Plane. Each word is hashed to one of them.
WORD_SYMBOLS = range(0x10000, 0x110000)
EDIT_CHUNK_SIZE = 500
# Each form (normalised line) generates many keys. These form and word limits let a task sort its keys in memory.
FORMS_PER_TASK = 25_000
WORDS_PER_TASK = 1_500_000
MAX_TASKS = 200_000
# Approximate number of n-gram key arrays sorted per task. Above 128, Spark falls back to sort-based aggregation.
BUCKETS_PER_TASK = 64
# Number of low bits of `monotonically_increasing_id` that hold the row index within a partition.
ROW_BITS = 33
# A route (partition key) is hot if its form count exceeds both BUSY_FORMS and HOT_KEY_FRACTION of all forms.
# Counts are estimated by sampling one in every BUSY_COUNT_STEP forms.
BUSY_FORMS = 1_000
HOT_KEY_FRACTION = 1 / 20_000
BUSY_COUNT_STEP = 50
# Approximate number of forms sampled to fit the n-gram ordering. Affects performance only.
FORM_SAMPLE_SIZE = 20_000
# When sizing a broadcast, a row with a sketch counts as this many rows.
SKETCH_ROWS = 4


@dataclass(frozen=True)
class LineSimilarity:
    """Thresholds for treating two different lines as near-duplicates.

    Every pair whose word-level edit similarity, relative to the longer line, is at least `percent` is linked.

    The other fields only control which pairs are compared first: those whose SimHash fingerprints, split into
    `blocks` blocks, match in all but `sure_bits` blocks and differ in at most `max_bits` bits. More blocks give
    longer keys: use 6 for billions of distinct lines and 8 for hundreds of billions.
    """

    percent: int = 80
    sure_bits: int = 3
    max_bits: int = 10
    blocks: int = 6

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")


@frees_scratch
def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep only the first occurrence, by `doc_id` and line number, in each connected component of similar lines.

    Returns every input row with `text` rewritten and with `removed_lines`, the zero-based indices of the dropped
    lines. Texts are split on line feeds, and lines are compared in normalised form: lowercased runs of letters and
    digits, joined by single spaces. Identical forms, matched by a 64-bit hash, are always in the same component.

    Lines without a letter or digit are always kept. Null and empty texts are unchanged, and a text that loses all
    its lines becomes empty. Texts and lines are never truncated. Rows with the same id and text are treated as one
    document and get the same result; other ties on id are broken by a hash of the text, and null ids sort first.
    Other columns pass through, except an existing `removed_lines`. Empty input returns no rows.
    """
    lines = _encode_lines(_lines(_deduplicate_texts(docs)))
    forms_df, duplicates_df = _split_forms_and_duplicates(lines)
    removed_df = duplicates_df.select("place").union(
        _get_duplicate_positions(
            lines.rows, _cluster_similar_forms(lines, forms_df, similarity)
        )
    )
    removed_by_doc_df = removed_df.groupBy("place.doc").agg(
        sort_array(collect_set("place.line_no")).alias("removed_lines")
    )
    results_df = store(
        removed_by_doc_df, row_size=1 + shiftright(F.size("removed_lines"), 3)
    ).lookup()
    return _drop_removed_lines(
        join_document_results(
            docs, results_df, {"removed_lines": array().cast("array<int>")}
        )
    )


def _words(line: Column) -> Column:
    return regexp_extract_all(lower(line), lit(WORD_PATTERN), 0)


def _symbols(words: Column | str) -> Column:
    return transform(
        words,
        lambda word: WORD_SYMBOLS.start
        + F.hash(word).bitwiseAND(len(WORD_SYMBOLS) - 1),
    )


def _features(similarity: LineSimilarity) -> Column:
    """Return the distinct `symbols`, excluding `numbers` if changing all of them stays within the edit threshold.

    Lines that differ only in a date or a counter then get the same fingerprint, but mostly numeric lines do not.
    """
    has_few_numbers = array_size("numbers") * 100.0 <= col("size") * float(
        100 - similarity.percent
    )
    return when(has_few_numbers, array_except("symbols", "numbers")).otherwise(
        array_distinct("symbols")
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct (doc_id, text) rows, comparing only rows with duplicate ids to avoid a full corpus shuffle."""
    texts = docs.select("doc_id", "text")
    duplicate_ids = store(
        texts.groupBy(col("doc_id").alias("repeated")).count().filter(col("count") > 1)
    )
    if not duplicate_ids.size:
        return texts
    same_id = equal_null("doc_id", "repeated")
    unique_df, duplicates_df = (
        texts.join(duplicate_ids.lookup(), same_id, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.distinct())


def _lines(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per `line` that contains a word, with its position in `place`."""
    keyed_df = texts.select(document_key().alias("doc"), "text").select("doc.*", "text")
    lines_df = keyed_df.select(
        "id",
        "text_hash",
        posexplode_outer(split("text", "\n")).alias("line_no", "line"),
    )
    position = struct(struct("id", "text_hash").alias("doc"), "line_no")
    return lines_df.filter(col("line").rlike(WORD_PATTERN)).select(
        position.alias("place"), "line"
    )


def _encode_lines(lines_df: DataFrame) -> StagedTable:
    """Encode each line as its `place` and its normalised form's `digest`, `size`, `symbols` and `numbers`, if any.

    This is the only step that tokenises lines. `form` is a nearly contiguous surrogate id, which is stable because
    it is materialised. It takes less space than a hash in downstream shuffles.
    """
    # Only words that begin with a digit sort before the colon.
    numeric_symbols = when(
        array_min("words") < ":", _symbols(F.filter("words", lambda word: word < ":"))
    )
    encoded_df = lines_df.withColumn("words", _words(col("line"))).select(
        "place",
        xxhash64("words").alias("digest"),
        _symbols("words").alias("symbols"),
        numeric_symbols.alias("numbers"),
    )
    indexed_df = encoded_df.withColumns(
        {"form": monotonically_increasing_id(), "size": F.size("symbols")}
    )
    partition_id = shiftright("form", ROW_BITS)
    row_index = col("form").bitwiseAND(2**ROW_BITS - 1)
    staged_df, metrics = materialize_with_metrics(
        indexed_df, size=F.count("*"), most_in_task=F.max(row_index + 1)
    )
    return StagedTable(
        staged_df.withColumn(
            "form", partition_id * (metrics["most_in_task"] or 0) + row_index
        ),
        metrics["size"] or 0,
    )


def _split_forms_and_duplicates(lines: StagedTable) -> tuple[DataFrame, DataFrame]:
    """Split lines into the first occurrence of each normalised form and the remaining duplicates."""
    by_digest = lines.rows.groupBy(col("digest").alias("repeated"))
    counts_df = by_digest.agg(
        min_by("form", "place").alias("first"), F.count("*").alias("count")
    )
    first_seen_df = store(counts_df.filter(col("count") > 1).drop("count")).lookup()
    is_duplicate = (col("digest") == col("repeated")) & (col("form") != col("first"))
    return lines.rows.join(first_seen_df, is_duplicate, "left_anti"), lines.rows.join(
        first_seen_df, is_duplicate, "left_semi"
    )


def _cluster_similar_forms(
    lines: StagedTable, forms_df: DataFrame, similarity: LineSimilarity
) -> StagedTable:
    """Cluster distinct normalised forms into connected components.

    Each form is first compared with the leader (smallest form id) of each of its fingerprint and n-gram keys, which
    connects large clusters in linear time. After that, a form is compared only with other components that share
    enough n-gram keys with it. Similar forms always share enough keys, so no edge is missed, and forms that share
    too few need no fingerprint.
    """
    sample_df = forms_df.filter(col("form") % (1 + lines.size // FORM_SAMPLE_SIZE) == 0)
    ngram_keys = GramKeys.fit(
        materialize(sample_df.select("form", "symbols")), similarity.percent
    )
    min_overlap_df = lines.rows.select(
        "form", "size", ngram_keys.least_shared(col("size")).alias("needed")
    )
    shared_keys_df = _drop_singleton_ngrams(
        ngram_keys.under_keys(forms_df.select("form", "symbols")), lines
    )
    members_df = _get_ngram_candidates(
        shared_keys_df, min_overlap_df, similarity.percent
    )
    filtered_df = lines.rows.drop("place", "digest").join(
        store(_filter_by_shared_keys(members_df)).lookup(), "form", "left_semi"
    )
    candidate_forms_df = materialize(filtered_df)

    is_near = (
        distance(col("fingerprint"), col("other_fingerprint")) <= similarity.max_bits
    )
    simhash_pairs_df = (
        _get_pigeonhole_candidates(candidate_forms_df, similarity)
        .filter(is_near)
        .select("form", "other")
    )
    ngram_pairs_df = members_df.filter(
        col("fits_other") & (col("times") >= col("needed"))
    ).select("form", "other")
    components = connected_components(
        _verified(
            simhash_pairs_df.union(ngram_pairs_df), candidate_forms_df, similarity
        )
    )
    cross_pairs = _get_cross_group_pairs(
        members_df.drop("fits_other"), candidate_forms_df, components, similarity
    )
    return (
        merge_components(
            components, _verified(cross_pairs.rows, candidate_forms_df, similarity)
        )
        if cross_pairs.size
        else components
    )


def _drop_singleton_ngrams(keyed: DataFrame, lines: StagedTable) -> DataFrame:
    """Return (key, form, times) for all shared n-gram keys and a few others, merging keys with the same leader.

    Most keys are singletons, which are expensive to process with a window. Instead, each key and form are packed into
    one integer, each bucket is sorted as an array, and only entries with the same key as an adjacent entry are kept.
    Key collisions caused by packing only add candidate pairs.
    """
    num_words, max_form_id = (
        value or 0 for value in lines.rows.agg(F.sum("size"), F.max("form")).first()
    )
    num_tasks = 1 + max(lines.size // FORMS_PER_TASK, num_words // WORDS_PER_TASK)
    form_bits = max_form_id.bit_length()
    key = col("key")
    form = col("form")
    common_flag = col("key").bitwiseAND(COMMON_FLAG)

    # Common keys would cause skew, so partition their rows by form instead and keep them all.
    partition_key = when(common_flag != 0, form).otherwise(
        shiftrightunsigned(key, 64 - HASH_BITS)
    )
    bucket = partition_key % (num_tasks * BUCKETS_PER_TASK)
    partitioned_df = (
        keyed.select("key", "form")
        .repartition(min(num_tasks, MAX_TASKS), bucket)
        .withColumn("bucket", bucket)
    )
    packed_entry = shiftleft(
        shiftright(key, form_bits).bitwiseAND(~COMMON_FLAG).bitwiseOR(common_flag),
        form_bits,
    ).bitwiseOR(form)
    buckets_df = partitioned_df.groupBy("bucket").agg(
        sort_array(collect_list(packed_entry)).alias("entries")
    )

    entries_df = buckets_df.select(
        "bucket", "entries", posexplode_outer("entries").alias("at", "entry")
    )
    unpacked_cols = {
        "key": shiftright("entry", form_bits),
        "form": col("entry").bitwiseAND(2**form_bits - 1),
    }
    prev_key, next_key = (
        shiftright(get("entries", col("at") + offset), form_bits) for offset in (-1, 1)
    )
    shared_keys_df = (
        entries_df.withColumns(unpacked_cols)
        .filter((common_flag != 0) | (key == prev_key) | (key == next_key))
        .select("bucket", *unpacked_cols)
    )
    with_leader_df = shared_keys_df.withColumn(
        "leader", F.min("form").over(Window.partitionBy("bucket", "key"))
    )
    by_merged_key = with_leader_df.groupBy(
        when(common_flag != 0, key).otherwise(col("leader")).alias("key"), "form"
    )
    return materialize(by_merged_key.agg(F.count("*").alias("times")))


@frees_scratch
def _get_ngram_candidates(
    keyed: DataFrame, needs: DataFrame, percent: int
) -> DataFrame:
    """Return forms with at least `needed` shared keys, with one row per leader (`other`) and its key count (`times`).

    Forms that share a key also share its leader. Similar lines share dozens of keys, but those keys have only a few
    distinct leaders. A form is dropped from a leader's group if no other form in it has a compatible length.
    `fits_other` indicates whether the leader's own length is compatible.
    """
    totals_df = (
        keyed.groupBy("form").agg(F.sum("times").alias("shared")).join(needs, "form")
    )
    eligible_forms = store(
        totals_df.filter(col("shared") >= col("needed")).drop("shared")
    )
    members_df = materialize(keyed.join(eligible_forms.lookup(), "form"))
    leader_aggs = [
        F.min("form").alias("other"),
        min_by("size", "form").alias("other_size"),
    ]
    leaders_df = members_df.groupBy("key").agg(
        F.count("*").alias("count"), *leader_aggs
    )
    with_leader_df = members_df.join(
        store(leaders_df.filter(col("count") > 1).drop("count")).lookup(), "key"
    )
    is_length_compatible = _passes_length_filter(
        col("size"), col("other_size"), percent
    ).alias("fits_other")
    overlap_df = materialize(
        with_leader_df.groupBy(
            "form", "needed", "size", "other", is_length_compatible
        ).agg(F.sum("times").alias("times"))
    )
    unmatched_sizes = store(_find_unmatched_sizes(overlap_df, percent))
    return materialize(
        overlap_df.join(unmatched_sizes.lookup(), ["other", "size"], "left_anti").drop(
            "size"
        )
    )


def _find_unmatched_sizes(members: DataFrame, percent: int) -> DataFrame:
    """Return (other, size) for members whose length is compatible with no other member of the same leader.

    Rows are aggregated first, so the window processes each size only once per leader.
    """
    size = col("size")
    size_window = Window.partitionBy("other").orderBy("size")
    matches_prev, matches_next = (
        _passes_length_filter(size, offset_fn(size, 1, 0).over(size_window), percent)
        for offset_fn in (lag, lead)
    )
    counts_df = members.groupBy("other", "size").count()
    return (
        counts_df.withColumn(
            "lone", (col("count") == 1) & ~matches_prev & ~matches_next
        )
        .filter("lone")
        .select("other", "size")
    )


def _passes_length_filter(
    left_size: Column, right_size: Column, percent: int
) -> Column:
    """Check that the shorter line has at least `percent` of the longer line's word count, as similar lines must."""
    return (
        least(left_size, right_size).cast("long") * 100
        >= greatest(left_size, right_size).cast("long") * percent
    )


def _filter_by_shared_keys(members: DataFrame, *group_cols: str) -> DataFrame:
    """Group by form and any `group_cols`, and return the groups with at least `needed` shared keys."""
    totals_df = members.groupBy("form", "needed", *group_cols).agg(
        F.sum("times").alias("shared")
    )
    return totals_df.filter(col("shared") >= col("needed")).select("form", *group_cols)


def _get_cross_group_pairs(
    members: DataFrame,
    fetched: DataFrame,
    components: StagedTable,
    similarity: LineSimilarity,
) -> StagedTable:
    """Return all distinct candidate pairs (form, other) whose forms are in different components.

    Each component is aggregated to one row per leader, regardless of its form count. Only forms from the smaller of
    two components are checked against that row, and only those that pass with enough shared keys are joined to the
    larger component's forms.
    """
    sketch = col("outline")
    other_sketch = col("other_outline")
    percent = similarity.percent
    component_sizes_df = components.lookup_within(
        components.rows.groupBy("component").agg(F.count("*").alias("rank"))
    )
    labelled_df = with_component_id(
        build_sketches(fetched.select("form", "symbols")), "form", components
    )
    sketches = store(
        labelled_df.join(component_sizes_df, "component", "left").fillna({"rank": 0}),
        lit(SKETCH_ROWS),
    )
    member_sketches_df = materialize(
        members.withColumnRenamed("other", "leader").join(sketches.lookup(), "form")
    )

    by_leader_component = member_sketches_df.groupBy(
        "leader", col("rank").alias("host_rank"), col("component").alias("host")
    )
    merged_sketches_df = by_leader_component.agg(
        merge_sketches(sketch).alias("other_outline"), F.max("times").alias("most")
    )
    is_smaller_component = array("rank", "component") < array("host_rank", "host")
    joined_df = member_sketches_df.join(
        store(merged_sketches_df, lit(SKETCH_ROWS)).lookup(), "leader"
    )
    filtered_df = joined_df.filter(
        may_be_similar(sketch, other_sketch, percent) & is_smaller_component
    )
    probes = store(
        _filter_by_shared_keys(
            filtered_df.withColumn("times", least("times", "most")), "host"
        )
    )
    if not probes.size:
        return StagedTable(probes.rows.toDF("form", "other"), 0)

    probe_sketches = store(
        sketches.rows.select("form", "outline").join(probes.lookup(), "form"),
        lit(SKETCH_ROWS),
    )
    target_sketches_df = sketches.rows.select("form", "outline", "component").toDF(
        "other", "other_outline", "host"
    )
    is_candidate = may_be_similar(sketch, other_sketch, percent) & may_be_similar(
        other_sketch, sketch, percent
    )
    return store(
        target_sketches_df.join(probe_sketches.lookup(), "host")
        .filter(is_candidate)
        .select("form", "other")
    )


def _get_pigeonhole_candidates(
    forms_df: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return one row per form and shared pigeonhole `key`, with the key's `count` and its leader as `other`."""
    simhashes = store(
        fingerprints(
            forms_df.select("form", _features(similarity).alias("features")), "features"
        )
    )
    members = store(
        _drop_singleton_keys(
            simhashes, PigeonholeKeys(similarity.blocks, similarity.sure_bits)
        )
    )
    # Most chance key collisions involve just two forms with a large Hamming distance.
    count = F.count("*")
    is_near = bit_count(bit_xor("fingerprint")) <= similarity.max_bits
    is_candidate = ((count > 2) | ((count == 2) & is_near)).alias("promising")
    leader_aggs = [
        F.min("form").alias("other"),
        min_by("fingerprint", "form").alias("other_fingerprint"),
    ]
    leaders_df = (
        members.rows.groupBy("key")
        .agg(count.alias("count"), *leader_aggs, is_candidate)
        .filter("promising")
    )
    return materialize(
        members.rows.join(members.lookup_within(leaders_df.drop("promising")), "key")
    )


def _drop_singleton_keys(
    forms: StagedTable, pigeonhole_keys: PigeonholeKeys
) -> DataFrame:
    """Return (form, fingerprint, key) for all shared keys and a few singletons.

    Forms are shuffled once per route, and their keys are generated and counted within each partition. Hot routes
    would cause skew, so their forms skip this shuffle and keep all of the route's keys. Which routes are classified
    as hot therefore does not affect the final result.
    """
    routed_df = pigeonhole_keys.on_routes(forms.rows.select("form", "fingerprint"))
    route = pigeonhole_keys.route()
    route_counts_df = (
        routed_df.filter(col("form") % BUSY_COUNT_STEP == 0)
        .groupBy(route.alias("busy"))
        .count()
    )
    hot_routes = store(
        route_counts_df.filter(
            col("count") * BUSY_COUNT_STEP
            > max(BUSY_FORMS, forms.size * HOT_KEY_FRACTION)
        )
    )
    unskewed_df, skewed_df = (
        routed_df.join(hot_routes.lookup(), route == col("busy"), how)
        for how in ("left_anti", "left_semi")
    )

    partitioned_df = unskewed_df.repartition(
        min(1 + forms.size // FORMS_PER_TASK, MAX_TASKS), route
    )
    # Sort before exploding rows into keys to make the window's own sort cheap.
    keyed_df = pigeonhole_keys.under_keys(
        partitioned_df.withColumn("route", route).sortWithinPartitions("route")
    )
    shared_keys_df = keyed_df.withColumn(
        "shared", F.count("*").over(Window.partitionBy("route", "key")) > 1
    ).filter("shared")
    return pigeonhole_keys.under_keys(skewed_df).unionByName(
        shared_keys_df.drop("route", "shared")
    )


def _spelling() -> Column:
    """Encode a line's `symbols` as a string with one character per word."""
    hex_string = array_join(
        transform("symbols", lambda symbol: lpad(F.hex(symbol), 8, "0")), ""
    )
    return decode(unhex(hex_string), "UTF-32")


def _verified(
    candidates: DataFrame, fetched: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return candidate pairs (form, other) that meet the edit similarity threshold. Only their lines are shuffled."""
    ordered_pair = greatest("form", "other").alias("form"), least(
        "form", "other"
    ).alias("other")
    pairs = store(
        candidates.filter(col("form") != col("other")).select(*ordered_pair).distinct()
    )
    form_ids_df = pairs.lookup_within(
        pairs.rows.select(explode(array("form", "other")).alias("form")).distinct()
    )
    encoded_df = materialize(
        fetched.join(form_ids_df, "form", "left_semi").select(
            "form", _spelling().alias("spelling")
        )
    )
    encoded_pairs_df = pairs.rows.join(encoded_df, "form").join(
        encoded_df.toDF("other", "other_spelling"), "other"
    )
    is_similar = _meets_edit_similarity(
        col("spelling"), col("other_spelling"), similarity.percent
    )
    return encoded_pairs_df.filter(is_similar).select("form", "other")


def _meets_edit_similarity(left: Column, right: Column, percent: int) -> Column:
    """Check that the Levenshtein similarity, relative to the longer string, is at least `percent`.

    The exact distance takes quadratic time. Summing per-chunk distances gives an upper bound in linear time,
    so that is tried first for long strings.
    """
    max_length = greatest(length(left), length(right))
    max_edits = floor(max_length.cast("long") * (100 - percent) / 100).cast("int")

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        return acc + levenshtein(
            substring(left, start, EDIT_CHUNK_SIZE),
            substring(right, start, EDIT_CHUNK_SIZE),
        )

    upper_bound = aggregate(
        sequence(lit(1), max_length, lit(EDIT_CHUNK_SIZE)), lit(0), add_chunk_distance
    )
    passes_exact_check = call_function("levenshtein", left, right, max_edits) >= 0
    return when(
        (max_length > 4 * EDIT_CHUNK_SIZE) & (upper_bound <= max_edits), True
    ).otherwise(passes_exact_check)


def _get_duplicate_positions(lines_df: DataFrame, components: StagedTable) -> DataFrame:
    """Return the `place` of every form in a component except the one that occurs first."""
    nodes_df = components.lookup_within(
        components.rows.union(
            components.rows.select("component", "component").distinct()
        )
    )
    positions_df = materialize(
        lines_df.select(col("form").alias("node"), "place").join(nodes_df, "node")
    )
    first_seen_df = (
        positions_df.groupBy("component")
        .agg(min_by("node", "place").alias("node"))
        .select("node")
    )
    return positions_df.join(
        components.lookup_within(first_seen_df), "node", "left_anti"
    ).select("place")


def _drop_removed_lines(docs: DataFrame) -> DataFrame:
    lines_col = unique_column_name()
    has_removed_lines = F.size("removed_lines") > 0
    retained_indices = array_except(
        sequence(lit(0), F.size(lines_col) - 1), "removed_lines"
    )
    deduped_text = array_join(
        transform(retained_indices, lambda line_no: get(lines_col, line_no)), "\n"
    )
    split_df = docs.withColumn(lines_col, when(has_removed_lines, split("text", "\n")))
    return split_df.withColumn(
        "text", when(has_removed_lines, deduped_text).otherwise(col("text"))
    ).drop(lines_col)
