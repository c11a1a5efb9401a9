{data_quality_audit}
