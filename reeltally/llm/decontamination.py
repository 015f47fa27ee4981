"""Detect benchmark passages in training documents, tolerating some word substitutions.

Both sides are hashed with spaced seeds and joined on the hashes, then the tokens around each hit
are compared. The corpus is scanned once. A Bloom filter of the benchmark seeds prunes the corpus
seeds to the few that may join, so the texts themselves are never shuffled.

Tokens are case-insensitive runs of letters and digits; each Chinese or Japanese character is its
own token. An item shorter than the scheme's window must match exactly and in full. An item shorter
than the shortest mask (8 tokens by default) could occur by chance, so it never matches.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from reeltally.llm.documents import (
    DOCUMENT_OVERHEAD_BYTES,
    apply_text_kernel,
    with_row_key,
)
from reeltally.llm.kernels.seeds import FILTER_PROBES, SeedScheme, find_seeds
from reeltally.operators.joins import join_lookup
from reeltally.sources.scratch import Workspace, materialize

DEFAULT_SCHEME = SeedScheme()

_SEEDS_SCHEMA = "n_tokens bigint, seeds array<struct<seed bigint, position bigint, context array<int>>>"

# Caps the broadcast Bloom filter at 64 MB. Extra false positives only send more seeds to the join.
_MAX_FILTER_WORDS = 1 << 23


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return every document window that matches a window in `benchmark` (``item_id``, ``text``).

    The columns are ``doc_id``, the token offsets ``start`` and ``end``, the minimum
    ``n_substitutions`` of any match, and the lowest matching ``item_id``. Duplicate input rows are
    reported once.
    """
    with Workspace() as workspace:
        _, overlaps = _search_overlaps(docs, benchmark, scheme, workspace)
        return materialize(overlaps.drop("row_key"))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_overlaps`` for each row of `docs`.

    For a contaminated document, ``item_id`` is the lowest matching item from `find_overlaps`, and
    ``first_token`` is the offset of the earliest overlap.
    """
    with Workspace() as workspace:
        doc_seeds, overlaps = _search_overlaps(docs, benchmark, scheme, workspace)
        stats = overlaps.groupBy("row_key").agg(
            count("*").alias("n_overlaps"),
            F.min("item_id").alias("item_id"),
            F.min("start").alias("first_token"),
        )
        flagged = join_lookup(
            doc_seeds.drop("seeds"), workspace.store(stats), ["row_key"], "left"
        )
        return materialize(
            flagged.select(
                "doc_id",
                col("n_overlaps").isNotNull().alias("contaminated"),
                coalesce("n_overlaps", lit(0)).alias("n_overlaps"),
                "item_id",
                "first_token",
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return the rows of `docs` that do not overlap the benchmark, preserving all columns."""
    keyed, key = with_row_key(docs)
    with Workspace() as workspace:
        doc_seeds, overlaps = _search_overlaps(docs, benchmark, scheme, workspace)
        contaminated = materialize(
            overlaps.select(col("row_key").alias(key)).distinct()
        )
        all_keys = doc_seeds.select(col("row_key").alias(key))
        clean = join_lookup(
            keyed, contaminated, [key], "left_anti", all_keys, DOCUMENT_OVERHEAD_BYTES
        )
    return clean.drop(key)


def _search_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return every document's candidate seeds and the overlaps found, both keyed by ``row_key``."""
    item_seeds = workspace.store(_extract_benchmark_seeds(benchmark, scheme))
    kernel = partial(find_seeds, scheme=scheme, bloom=_build_bloom_filter(item_seeds))
    seeds = apply_text_kernel(docs.sparkSession, kernel, _SEEDS_SCHEMA)["seeds"].alias(
        "seeds"
    )
    keyed, key = with_row_key(docs)
    doc_seeds = workspace.store(
        keyed.select("doc_id", col(key).alias("row_key"), seeds)
    )
    hits = join_lookup(
        doc_seeds.select("doc_id", "row_key", inline("seeds")), item_seeds, ["seed"]
    )
    windows = _find_matching_windows(hits, scheme).groupBy(
        "row_key", "doc_id", "start", "end"
    )
    min_exprs = (F.min(name).alias(name) for name in ("n_substitutions", "item_id"))
    return doc_seeds, windows.agg(*min_exprs)


def _extract_benchmark_seeds(benchmark: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Return distinct seeds with their contexts, so a passage shared by many items joins once."""
    kernel = partial(find_seeds, scheme=scheme, bloom=None)
    result = apply_text_kernel(
        benchmark.sparkSession, kernel, _SEEDS_SCHEMA, tile_bytes=1 << 16
    )
    seeds = benchmark.select("item_id", result.alias("found")).select(
        "item_id",
        least("found.n_tokens", lit(scheme.window)).cast("int").alias("width"),
        inline("found.seeds"),
    )
    grouped = seeds.groupBy("seed", "width", col("context").alias("item_context"))
    return grouped.agg(F.min("item_id").alias("item_id"))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    n_words = min(1 << (4 * item_seeds.count()).bit_length(), _MAX_FILTER_WORDS)
    word_index = shiftrightunsigned("seed", 32).bitwiseAND(n_words - 1)
    bit_indices = (
        shiftright("seed", 6 * probe).bitwiseAND(63) for probe in range(FILTER_PROBES)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit, bit_indices))
    word_indices, word_masks = (
        item_seeds.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[word_indices.to_numpy()] = word_masks.to_numpy()
    return bloom.view(np.uint64)


def _find_matching_windows(hits: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Slide a window over each hit's document and item contexts, using bitmasks of mismatches."""
    pairs = [(col("context")[i], col("item_context")[i]) for i in range(scheme.context)]
    compared = hits.withColumns(
        {
            "differs": _bit_mask([left != right for left, right in pairs]),
            "outside": _bit_mask([(left == 0) | (right == 0) for left, right in pairs]),
        }
    ).withColumn("shift", explode(lit(list(range(scheme.lead + 1)))))
    width, shift = col("width"), col("shift")
    window_mask = _bit(shift + width) - _bit(shift)
    start = col("position") - scheme.lead + shift
    n_substitutions = bit_count(window_mask.bitwiseAND(col("differs")))
    max_allowed = when(width == scheme.window, scheme.max_substitutions).otherwise(0)
    is_match = (window_mask.bitwiseAND(col("outside")) == 0) & (
        n_substitutions <= max_allowed
    )
    return compared.where(is_match).withColumns(
        {"start": start, "end": start + width, "n_substitutions": n_substitutions}
    )


def _bit(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), place.cast("int"))


def _bit_mask(flags: list[Column]) -> Column:
    return sum(shiftleft(flag.cast("bigint"), i) for i, flag in enumerate(flags))
