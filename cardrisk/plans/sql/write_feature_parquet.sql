SELECT * FROM $feature_table WHERE in_training
