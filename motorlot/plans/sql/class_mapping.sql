SELECT class, count, class_key,
       CASE WHEN cn IN ('', 'basic') THEN 'standard' ELSE cn END AS class_new
FROM (
  SELECT class, count(*) AS count, any_value(k) AS class_key,
         lower(regexp_replace(
           replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(any_value(k),
             'Automtic', ''), 'Automatic', ''), 'automatic', ''), 'A/T', ''), 'F/O', 'full option'),
             'f/o', 'full option'), 'None', 'basic'), 'M/T', ''), ' /', ''), 'Manual', ''), 'manual', ''),
           '^\s+|\s+$', '', 'g')) AS cn
  FROM (SELECT class, CASE WHEN class IS NULL OR class = '' THEN 'Basic' ELSE replace(class, 'None', 'Basic') END AS k
        FROM listing_snapshots)
  GROUP BY class
)
