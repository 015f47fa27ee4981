"""Build a table of a corpus's distinct texts and the shingles they share with other texts.

All shingles in the corpus are counted. Most occur in only one text and cannot contribute to an
overlap, so texts with too many unique shingles are ruled out as candidates here. Only the remaining
texts keep their shingles.

Texts are partitioned into pages by row hash, which avoids skew from heavily duplicated texts. Each
page pre-aggregates its shingle counts and sends them to hash buckets as packed arrays, so even a
very common shingle reaches its bucket only once per page. Each bucket returns global frequencies.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from reeltally.llm.documents import digest, sanitize_text
from reeltally.llm.kernels.arrays import Ragged, group_indices_by_key
from reeltally.llm.kernels.shingles import (
    JoinSettings,
    compute_set_features,
    build_shingle_sets,
)
from reeltally.session import SHUFFLE_PARTITIONS, session_settings
from reeltally.sources.scratch import Workspace

_COUNTS_SCHEMA = "page bigint, bucket bigint, shingles binary, tallies binary"
_LEVELS_SCHEMA = "page bigint, bucket bigint, levels binary"
_SETS_SCHEMA = (
    "digest binary, size bigint, n_shared bigint, typicality bigint, shared array<bigint>, "
    "prefix array<bigint>, counts binary, excess bigint"
)

_PAGES_PER_TASK = 32

# Each step materializes its output, so its shuffle files can be cleaned up afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def shingled(
    docs: DataFrame, settings: JoinSettings, space: Workspace
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a mapping of ``doc_id`` to text ``digest`` and a shingle table with one row per digest.

    The shingle table has a ``node`` id and the shingle set ``size`` for each text. Texts that share
    enough shingles to be near-duplicate candidates also have:

    - ``shared``: the ``n_shared`` shared shingles in a global order, rarest first;
    - ``prefix``: the leading shared shingles. Prefixes of a near-duplicate pair always overlap;
    - ``counts``: one-byte shingle counts per hash group, with overflow above 255 in ``excess``;
    - ``typicality``: a score that is highest for the most representative text of a cluster.

    Inside the ``with`` block, the shuffle partition count is raised if it is too low for the
    corpus, so that the data per task stays bounded.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "digest", digest(col("text"))
    )
    doc_digests = space.store(
        texts.select("doc_id", "digest", octet_length("text").alias("n_bytes"))
    )
    (n_bytes,) = doc_digests.agg(F.sum(col("n_bytes").cast("bigint") + 64)).first()
    n_pages = max(1, math.ceil((n_bytes or 0) / settings.page_bytes))
    n_tasks = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), math.ceil(n_pages / _PAGES_PER_TASK)
    )
    with session_settings(
        spark, _SHUFFLE_CLEANUP_CONF | {SHUFFLE_PARTITIONS: str(n_tasks)}
    ):
        yield doc_digests.drop("n_bytes"), space.store(
            _build_sets(texts, doc_digests, n_pages, settings)
        )


def _build_sets(
    texts: DataFrame, doc_digests: DataFrame, n_pages: int, settings: JoinSettings
) -> DataFrame:
    row_hash = xxhash64("doc_id", "digest")
    pages = texts.select(
        pmod(row_hash, n_pages).alias("page"), "digest", "text"
    ).groupBy("page")
    assignments = doc_digests.groupBy("digest").agg(
        pmod(F.min(row_hash), n_pages).alias("page")
    )
    count_fn = partial(
        _count_page_shingles, n_words=settings.n_words, n_buckets=n_pages
    )
    counts = pages.cogroup(assignments.groupBy("page")).applyInArrow(
        count_fn, _COUNTS_SCHEMA
    )
    levels = counts.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, _LEVELS_SCHEMA
    )
    page_metadata = levels.unionByName(assignments, allowMissingColumns=True).groupBy(
        "page"
    )
    sets = pages.cogroup(page_metadata).applyInArrow(
        partial(_compute_page_features, settings=settings), _SETS_SCHEMA
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _shingle_assigned_texts(
    page: pa.Table, digests: pa.ChunkedArray, n_words: int
) -> Ragged:
    """Build shingle sets for this page's assigned texts. Each digest is assigned to one page."""
    texts = page["text"].take(pc.index_in(digests, page["digest"]))
    return build_shingle_sets(Ragged.of_bytes(texts), n_words)


def _count_page_shingles(
    page: pa.Table, chosen: pa.Table, n_words: int, n_buckets: int
) -> pa.Table:
    """Return a page's per-shingle counts, sorted by hash and bucketed by its high 32 bits.

    Only the low 32 bits are shuffled. Collisions can only inflate counts, so no matches are lost.
    """
    sets = _shingle_assigned_texts(page, chosen["digest"], n_words)
    shingles, counts = np.unique(sets.values, return_counts=True)
    buckets, lengths = np.unique((shingles >> 32) * n_buckets >> 32, return_counts=True)
    packed = (shingles.astype(np.uint32), np.minimum(counts, 255).astype(np.uint8))
    shingles, counts = (
        Ragged.of_lengths(a, lengths).to_binary().cast("binary") for a in packed
    )
    return pa.table(
        {
            "page": pa.repeat(page["page"][0], len(buckets)),
            "bucket": buckets.view(np.int64),
            "shingles": shingles,
            "tallies": counts,
        }
    )


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Compute a log-scaled frequency level for each shingle. A total count of 1 maps to level 0."""
    shingles = Ragged.of_bytes(bucket["shingles"], np.uint32)
    indices = group_indices_by_key(shingles.values)
    totals = indices.sums(Ragged.of_bytes(bucket["tallies"]).values[indices.values])
    levels = np.empty(len(shingles.values), np.uint8)
    levels[indices.values] = np.repeat(
        (4 * np.log2(totals)).astype(np.uint8), indices.lengths
    )
    packed = Ragged(levels, shingles.offsets).to_binary().cast("binary")
    return bucket.select(["page", "bucket"]).append_column("levels", packed)


def _compute_page_features(
    page: pa.Table, replies: pa.Table, settings: JoinSettings
) -> pa.Table:
    digests = replies["digest"].drop_null()
    sets = _shingle_assigned_texts(page, digests, settings.n_words)
    indices = group_indices_by_key(sets.values)
    shingle_levels = Ragged.of_bytes(replies.sort_by("bucket")["levels"]).values
    levels = np.empty(len(sets.values), np.uint8)
    levels[indices.values] = np.repeat(shingle_levels, indices.lengths)
    return pa.table(
        {"digest": digests} | compute_set_features(sets, levels, settings.min_percent)
    )
