"""Parse, union and merge book metadata from files and lookup responses into a master table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    flatten,
    from_json,
    inline,
    json_object_keys,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from mentionrank.functions.numbers import integer_divide
from mentionrank.functions.payloads import (
    is_complete_json,
    extract_json_value,
    strict_cast_variant,
)
from mentionrank.operators.joins import union_batches
from mentionrank.operators.ordering import first_per_key
from mentionrank.sources.schemas import BOOK

_ROW_LABEL = r"\A(0|[1-9][0-9]*)\z"
# Matches quotes inside a JSON string, however they are escaped. Escaped backslashes are matched
# too, so that they are consumed as a pair.
_INNER_QUOTE = r"""\\\\|\\"|\\u002[27]|'"""


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the paths of files that are not a single complete JSON object."""
    body = col("body")
    return files.filter(~(is_complete_json(body) & body.rlike(r"\A\s*\{"))).select(
        "path"
    )


def parse_frame_files(files: DataFrame) -> DataFrame:
    """Parse column-oriented JSON files (``{column: {row label: value}}``) into typed book rows.

    Each file is transposed within its partition, in time linear in its size and with no shuffle.
    Malformed files produce no rows, and values of the wrong type become null.
    """
    body = col("body")
    # Mask inner quotes so that a string containing JSON is not mistaken for a column object.
    masked_body = regexp_replace(when(is_complete_json(body), body), _INNER_QUOTE, "_")
    columns = map_values(extract_json_value(masked_body, "", "map<string, string>"))
    labels_per_column = transform(columns, lambda cells: json_object_keys(cells))
    row_labels = F.filter(
        array_distinct(flatten(array_compact(labels_per_column))),
        lambda label: label.rlike(_ROW_LABEL) & label.try_cast("long").isNotNull(),
    )
    rows_by_label = map_from_entries(
        transform(
            row_labels,
            lambda label: struct(label, struct(label.cast("long").alias("row_no"))),
        )
    )
    for name, data_type in BOOK.items():
        rows_by_label = _add_column_cells(rows_by_label, name, data_type)

    cells_schema = ", ".join(
        f"{name} map<string, {'string' if data_type == 'string' else 'variant'}>"
        for name, data_type in BOOK.items()
    )
    parsed = files.select("path", "body", from_json(body, cells_schema).alias("cells"))
    return parsed.select("path", inline(map_values(rows_by_label)))


def _add_column_cells(rows_by_label: Column, name: str, data_type: str) -> Column:
    """Add one column's cells to a map from row label to row."""

    def add_field(_: Column, row: Column, cell: Column) -> Column:
        return row.withField(
            name,
            cell if data_type == "string" else strict_cast_variant(cell, data_type),
        )

    cells = coalesce(col("cells")[name], create_map())
    return map_filter(
        map_zip_with(rows_by_label, cells, add_field), lambda _, row: row.isNotNull()
    )


def format_frame_files(books: DataFrame, rows_per_file: int) -> DataFrame:
    """Serialize books to one column-oriented JSON ``body`` per ``row_no`` range.

    This is the inverse of ``parse_frame_files``. ``row_no`` must be unique.
    """
    rows = sort_array(collect_list(struct("row_no", *BOOK)))
    columns = [
        map_from_arrays("rows.row_no", f"rows.{name}").alias(name) for name in BOOK
    ]
    return (
        books.groupBy(integer_divide(col("row_no"), rows_per_file))
        .agg(rows.alias("rows"))
        .select(to_json(struct(*columns)).alias("body"))
    )


def deduplicate_books(*batches: DataFrame) -> DataFrame:
    """Union the batches and deduplicate on the book columns, counting occurrences in ``copies``."""
    return union_batches(*batches).groupBy(*BOOK).agg(count("*").alias("copies"))


def get_latest_per_isbn(records: DataFrame, *recency_cols: str) -> DataFrame:
    """Return the book columns of the latest record per ISBN, as ordered by ``recency_cols``."""
    records_with_isbn = records.filter(col("isbn").isNotNull())
    return first_per_key(
        records_with_isbn, ["isbn"], [desc(name) for name in recency_cols]
    ).select(*BOOK)


def upsert_books(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert whole records into ``master`` by ISBN, labeling each with its ``outcome``.

    Both inputs must have one record per ISBN.
    """
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        master.select("isbn", struct(*BOOK).alias("old"))
        .join(updates.select("isbn", struct(*BOOK).alias("new")), "isbn", "full")
        .select(coalesce(new, old).alias("book"), outcome.alias("outcome"))
        .select("book.*", "outcome")
    )
