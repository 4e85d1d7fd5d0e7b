FROM {{mart_calibration_buckets}}
