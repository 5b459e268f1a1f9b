SELECT scores.*, customer_segment FROM {rfm_scores} AS scores JOIN {segment_grid} USING (r_score, f_score)
