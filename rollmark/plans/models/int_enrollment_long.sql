-- One row per staged enrollment row and served grade.
SELECT * FROM $head_count_entries WHERE enrollment > 0
