"""Language identification using bit-sliced Bloom filters of character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftright,
)

from reeltally.llm.documents import TILE_BYTES, map_documents, sanitize_text
from reeltally.llm.kernels.arrays import Ragged, run_starts
from reeltally.llm.kernels.language_filter import (
    FIELD_BITS,
    N_PROBES,
    LanguageFilter,
    normalize_letters,
)
from reeltally.llm.kernels.words import hash_ngrams
from reeltally.sources.scratch import Workspace

# Limits the broadcast filter to 128 MB.
MAX_LANGUAGES = 512

# A task merges and flushes its partial counts once it has buffered this many.
_MAX_BUFFERED_COUNTS = 2_000_000


@dataclass(frozen=True)
class LanguageSettings:
    """N-gram lengths (`orders`), filter size (``2 ** cell_bits`` cells) and frequency thresholds.

    To be included, an n-gram must make up at least `min_share` of the language's n-grams. That
    share must also be at least `min_ratio` times its highest share in any language. Otherwise,
    quotations and boilerplate in a large corpus would add every common n-gram to every filter.
    """

    orders: tuple[int, ...] = (2, 4)
    cell_bits: int = 20
    min_share: float = 2e-6
    min_ratio: float = 0.25

    def __post_init__(self) -> None:
        if not 1 <= self.cell_bits <= FIELD_BITS:
            raise ValueError(f"cell_bits must be between 1 and {FIELD_BITS}")


DEFAULT_SETTINGS = LanguageSettings()


def train_language_filter(
    docs: DataFrame, settings: LanguageSettings = DEFAULT_SETTINGS
) -> LanguageFilter:
    """Train the filters on the full ``text`` of every row with a non-null ``lang``.

    Languages whose texts contain no letters are skipped. Rows are not deduplicated.
    """
    labeled = docs.select("lang", sanitize_text()).where(col("lang").isNotNull())
    count_fn = partial(_count_ngrams, orders=settings.orders)
    partial_counts = labeled.mapInArrow(count_fn, "lang string, gram bigint, n bigint")
    with Workspace() as workspace:
        counts = workspace.store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        ranked = (
            totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
        )
        if len(ranked) > MAX_LANGUAGES:
            raise ValueError(f"The documents have over {MAX_LANGUAGES} languages")
        lang_index = ranked.append_column(
            "number", pa.array(range(len(ranked)), pa.int32())
        )
        joined = counts.join(
            broadcast(docs.sparkSession.createDataFrame(lang_index)), "lang"
        )
        slices, cell_indices, masks = (
            _build_filter_cells(joined, settings).toArrow().columns
        )
    cells = np.zeros((-(-len(ranked) // 8), 1 << settings.cell_bits), np.uint8)
    cells[slices.to_numpy(), cell_indices.to_numpy()] = masks.to_numpy()
    return LanguageFilter.of(ranked["lang"].to_pylist(), settings.orders, cells)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document, using only its full text.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for
    false positives. Ties go to the language with more training text. The result is ``und`` with
    score 0 if the text has no letters or the model has no languages.
    """
    return map_documents(docs, model, "lang_pred string, score double", TILE_BYTES // 8)


def _build_filter_cells(counts: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Return the slice, cell index and language bitmask of every nonzero cell."""
    rel_freq = col("n") / col("total")
    max_rel_freq = F.max(rel_freq).over(Window.partitionBy("gram"))
    frequent = counts.where(rel_freq >= settings.min_share).withColumn(
        "highest", max_rel_freq
    )
    fields = (shiftright("gram", FIELD_BITS * probe) for probe in range(N_PROBES))
    cell_indices = array(
        *(field.bitwiseAND((1 << settings.cell_bits) - 1) for field in fields)
    )
    bits = frequent.where(rel_freq >= settings.min_ratio * col("highest")).select(
        shiftright("number", 3).cast("tinyint").alias("slice"),
        explode(cell_indices.cast("array<int>")).alias("place"),
        expr("shiftleft(1, number % 8)").cast("smallint").alias("bit"),
    )
    return bits.groupBy("slice", "place").agg(bit_or("bit"))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = defaultdict(list), 0
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = Ragged.of_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for _, tile in texts.tiles(TILE_BYTES):
                letters = normalize_letters(tile)
                for order in orders:
                    ngrams = hash_ngrams(letters, order).values.view(np.int64)
                    buffer[language].append(np.unique(ngrams, return_counts=True))
                    n_buffered += len(buffer[language][-1][0])
                if n_buffered >= _MAX_BUFFERED_COUNTS:
                    yield from _merge_counts(buffer)
                    buffer, n_buffered = defaultdict(list), 0
    yield from _merge_counts(buffer)


def _merge_counts(buffer: dict[str, list]) -> Iterator[pa.RecordBatch]:
    for language, partial_counts in buffer.items():
        ngrams, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(ngrams, kind="stable")
        group_starts = run_starts(ngrams[order])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(group_starts)),
                "gram": ngrams[order[group_starts]],
                "n": np.add.reduceat(counts[order], group_starts),
            }
        )
