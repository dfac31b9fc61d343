"""Pagination of ordered DataFrames. Page and item numbers are 1-based."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)

from pitchmart.operators.numbering import assign_ids, assign_ids_with_boundaries

PAGE_SIZE = 25
# Pages that end within this many rows are fetched with a top-k query.
TOP_K_MAX_ROWS = 10_000


def paginate(
    rows: DataFrame, order: Sequence[str], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row per `page`, with its `items` as an ordered array. Only the last page may be partial.

    Pages are built within sorted range partitions. Only pages that span a partition boundary are shuffled again.
    """
    _require_positive(page_size=page_size)
    numbered_df, partition_starts = assign_ids_with_boundaries(rows, order, 1, "_place")
    boundary_pages = sorted(
        {
            (row_number - 1) // page_size + 1
            for row_number in partition_starts
            if (row_number - 1) % page_size
        }
    )
    page = floor((col("_place") - 1) / page_size) + 1

    def pack_batch(entries: pa.RecordBatch) -> pa.RecordBatch:
        page_offsets = list(range(0, len(entries), page_size))
        items = pa.ListArray.from_arrays([*page_offsets, len(entries)], entries["item"])
        return pa.record_batch(
            {"page": entries["page"].take(page_offsets), "items": items}
        )

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = None
        for batch in batches:
            batch = pa.concat_batches([remainder, batch]) if remainder else batch
            if full_pages_end := len(batch) - len(batch) % page_size:
                yield pack_batch(batch[:full_pages_end])
            remainder = batch[full_pages_end:]
        if remainder:
            yield pack_batch(remainder)

    boundary_pages_df = paginate_numbered(
        numbered_df.where(page.isin(boundary_pages)), "_place", page_size
    )
    interior_items_df = numbered_df.where(~page.isin(boundary_pages)).select(
        page.alias("page"), struct(*rows.columns).alias("item")
    )
    return interior_items_df.mapInArrow(build_pages, boundary_pages_df.schema).union(
        boundary_pages_df
    )


def paginate_numbered(
    rows: DataFrame, place: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Like `paginate`, for rows with a 1-based row number in column `place`, which is excluded from the items."""
    item = struct(*(column for column in rows.columns if column != place))
    items = sort_array(collect_list(struct("item_no", item.alias("item"))))["item"]
    return (
        _add_page_columns(rows, place, page_size)
        .groupBy("page")
        .agg(items.alias("items"))
    )


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per item, with `page` and `item_no`."""
    entries = pages.select("page", posexplode("items").alias("index", "item"))
    return entries.select("page", (col("index") + 1).alias("item_no"), "item.*")


def get_page(
    rows: DataFrame, order: Sequence[str], page: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the rows of a single page, with `item_no`.

    Early pages use a top-k query, which avoids a full shuffle. For deep pages that would make every
    task buffer all preceding rows, so the input is numbered and filtered instead.
    """
    _require_positive(page=page, page_size=page_size)
    if page * page_size > TOP_K_MAX_ROWS:
        return get_page_by_row_number(
            assign_ids(rows, order, name="_place"), "_place", page, page_size
        )
    page_rows = rows.orderBy(*order).offset((page - 1) * page_size).limit(page_size)
    entry = struct(struct(*order).alias("order"), struct(*rows.columns).alias("item"))
    page_df = page_rows.agg(
        lit(page).alias("page"), sort_array(collect_list(entry))["item"].alias("items")
    )
    return explode_pages(page_df).drop("page")


def get_page_by_row_number(
    rows: DataFrame, place: str, page: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Like `get_page`, for rows with a 1-based row number in column `place`."""
    _require_positive(page=page)
    return (
        _add_page_columns(rows, place, page_size)
        .where(col("page") == page)
        .drop("page")
        .orderBy("item_no")
    )


def _add_page_columns(rows: DataFrame, place: str, page_size: int) -> DataFrame:
    _require_positive(page_size=page_size)
    index = col(place) - 1
    page = floor(index / page_size) + 1
    item_no = (index % page_size + 1).cast("int")
    return rows.select(page.alias("page"), item_no.alias("item_no"), "*").drop(place)


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
