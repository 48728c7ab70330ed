SELECT * FROM final_scores
