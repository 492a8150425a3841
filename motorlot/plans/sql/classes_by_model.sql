-- uses: clean
SELECT brand, model, class_new,
       upper(class_new[1]) || lower(class_new[2:]) AS value,
       array_to_string(list_transform(regexp_extract_all(class_new, '(\pL+|[^\pL]+)'),
         lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS label
FROM (SELECT DISTINCT brand, model, class_new FROM modelled) ORDER BY brand NULLS FIRST, model NULLS FIRST, value NULLS FIRST
