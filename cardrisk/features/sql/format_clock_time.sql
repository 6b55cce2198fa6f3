SELECT txkey, loctm FROM $clock_features
