-- The nine warehouse tables, one row per column.
SELECT * FROM (VALUES
  ('raw', 'cars_data', 1, 'indx', 'int'),
  ('raw', 'cars_data', 2, 'car_id', 'string'),
  ('raw', 'cars_data', 3, 'title', 'string'),
  ('raw', 'cars_data', 4, 'model_year', 'int'),
  ('raw', 'cars_data', 5, 'ad_date', 'date'),
  ('raw', 'cars_data', 6, 'transmission', 'boolean'),
  ('raw', 'cars_data', 7, 'price', 'string'),
  ('raw', 'cars_data', 8, 'fingerprint', 'string'),
  ('raw', 'cars_data', 9, 'fuel', 'string'),
  ('raw', 'cars_data', 10, 'brand', 'string'),
  ('raw', 'cars_data', 11, 'model', 'string'),
  ('raw', 'cars_data', 12, 'color', 'string'),
  ('raw', 'cars_data', 13, 'class', 'string'),
  ('raw', 'cars_data', 14, 'km', 'string'),
  ('raw', 'cars_data', 15, 'city', 'string'),
  ('raw', 'cars_body_data', 1, 'id', 'int'),
  ('raw', 'cars_body_data', 2, 'brand', 'string'),
  ('raw', 'cars_body_data', 3, 'model', 'string'),
  ('raw', 'cars_body_data', 4, 'body', 'string'),
  ('staging', 'temp', 1, 'brand', 'string'),
  ('staging', 'temp', 2, 'model', 'string'),
  ('staging', 'temp', 3, 'body', 'string'),
  ('staging', 'cars_body_data', 1, 'brand', 'string'),
  ('staging', 'cars_body_data', 2, 'model', 'string'),
  ('staging', 'cars_body_data', 3, 'body', 'string'),
  ('staging', 'cars_classes_data', 1, 'class_id', 'int'),
  ('staging', 'cars_classes_data', 2, 'class', 'string'),
  ('staging', 'cars_classes_data', 3, 'brand', 'string'),
  ('staging', 'cars_classes_data', 4, 'model', 'string'),
  ('staging', 'cars_data', 1, 'car_id', 'string'),
  ('staging', 'cars_data', 2, 'class_id', 'int'),
  ('staging', 'cars_data', 3, 'model_year', 'smallint'),
  ('staging', 'cars_data', 4, 'ad_date', 'date'),
  ('staging', 'cars_data', 5, 'transmission', 'boolean'),
  ('staging', 'cars_data', 6, 'price', 'int'),
  ('staging', 'cars_data', 7, 'fingerprint', 'string'),
  ('staging', 'cars_data', 8, 'km', 'int'),
  ('staging', 'cars_data', 9, 'color', 'string'),
  ('staging', 'cars_data', 10, 'fuel', 'string'),
  ('staging', 'cars_data', 11, 'city', 'string'),
  ('prod', 'cars_body_data', 1, 'brand', 'string'),
  ('prod', 'cars_body_data', 2, 'model', 'string'),
  ('prod', 'cars_body_data', 3, 'body', 'string'),
  ('prod', 'cars_classes_data', 1, 'class_id', 'int'),
  ('prod', 'cars_classes_data', 2, 'class', 'string'),
  ('prod', 'cars_classes_data', 3, 'brand', 'string'),
  ('prod', 'cars_classes_data', 4, 'model', 'string'),
  ('prod', 'cars_data', 1, 'car_id', 'string'),
  ('prod', 'cars_data', 2, 'class_id', 'int'),
  ('prod', 'cars_data', 3, 'model_year', 'smallint'),
  ('prod', 'cars_data', 4, 'ad_date', 'date'),
  ('prod', 'cars_data', 5, 'transmission', 'boolean'),
  ('prod', 'cars_data', 6, 'price', 'int'),
  ('prod', 'cars_data', 7, 'fingerprint', 'string'),
  ('prod', 'cars_data', 8, 'km', 'int'),
  ('prod', 'cars_data', 9, 'color', 'string'),
  ('prod', 'cars_data', 10, 'fuel', 'string'),
  ('prod', 'cars_data', 11, 'city', 'string')
) AS t(layer, table_name, position, column_name, data_type)
