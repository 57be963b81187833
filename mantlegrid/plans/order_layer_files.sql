SELECT model_id, file_id, file_name,
  CAST(split_part(file_name, '.', 4) AS INTEGER) AS layer,
  row_number() OVER (PARTITION BY model_id ORDER BY CAST(split_part(file_name, '.', 4) AS INTEGER), file_id)::INTEGER AS layer_rank
FROM source_files
WHERE kind = 'layer'
