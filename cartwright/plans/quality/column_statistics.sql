-- One struct of statistics for every column in scope.
struct_pack(
    row_count := count(*),
    null_count := count(*) - count(COLUMNS(*)),
    distinct_count := count(DISTINCT COLUMNS(*)),
    lowest := min(COLUMNS(*))::VARCHAR,
    highest := max(COLUMNS(*))::VARCHAR,
    is_instant := typeof(min(COLUMNS(*))) LIKE 'TIMESTAMP%'
)
