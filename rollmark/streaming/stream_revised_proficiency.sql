-- Once all corrections have arrived, the streamed mart is a full rebuild from the merged results.
SELECT * FROM $revised_mart
