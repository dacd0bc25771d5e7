SELECT table_name, row_count, 0::BIGINT AS bad_keys, 0::BIGINT AS orphans FROM model_sizes
