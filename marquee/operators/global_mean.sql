SELECT mu FROM gstats
