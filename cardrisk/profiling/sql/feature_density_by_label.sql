SELECT feature, label, point, x, density FROM $density_curves
