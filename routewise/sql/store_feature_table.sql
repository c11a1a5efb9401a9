{build_feature_table}
