-- An aggregate: the nine decile cuts of v.
list_select(list(v ORDER BY v) FILTER (v IS NOT NULL), [ceil(k * count(v) / 10)::BIGINT FOR k IN range(1, 10)])
