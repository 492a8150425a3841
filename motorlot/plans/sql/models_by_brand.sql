-- uses: clean
SELECT brand, model,
       array_to_string(list_transform(regexp_extract_all(model, '(\pL+|[^\pL]+)'),
         lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS label
FROM (SELECT DISTINCT brand, model FROM modelled) ORDER BY brand NULLS FIRST, model NULLS FIRST
