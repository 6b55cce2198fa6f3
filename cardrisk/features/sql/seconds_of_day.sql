SELECT txkey, loctm_seconds FROM $clock_features
