SELECT * EXCLUDE (rfm_segment_code, segment) FROM rfm_segmented
