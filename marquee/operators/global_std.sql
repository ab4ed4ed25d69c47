SELECT sigma FROM gstats
