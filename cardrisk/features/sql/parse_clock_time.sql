SELECT txkey, hour, substr(loctm, 3, 2)::INTEGER AS minute, substr(loctm, 5, 2)::INTEGER AS second FROM $clock_features
