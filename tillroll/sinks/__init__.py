"""Writers: the partitioned transactions table, quarantines and CSV reports."""
