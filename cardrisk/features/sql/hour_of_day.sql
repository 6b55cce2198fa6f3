SELECT txkey, hour FROM $clock_features
