-- Unicode's full lower-casing of the column "text". DuckDB maps letter by letter, which
-- misses the dotted capital I and the sigma at the end of a word.
lower(regexp_replace(
    replace(text, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$$)', '\1ς\2', 'g'
))
