-- One book per row label of each readable file.
WITH file_columns AS (
    SELECT path, unnest(map_entries(try_cast(try_cast(body AS JSON) AS MAP(VARCHAR, JSON)))) AS col
    FROM snapshot_files
),
cells AS (
    SELECT path, col.key AS name, unnest(map_entries(try_cast(col.value AS MAP(VARCHAR, JSON)))) AS cell
    FROM file_columns
),
elements AS (
    SELECT path, try_cast(cell.key AS BIGINT) AS row_no, json_group_object(name, cell.value) AS book
    FROM cells
    WHERE regexp_full_match(cell.key, '0|[1-9][0-9]*') AND row_no IS NOT NULL
    GROUP BY path, row_no
)
SELECT * FROM ${typed_books}
