"""Writers: line files, time-partitioned folders, console text and keyed publishing."""
