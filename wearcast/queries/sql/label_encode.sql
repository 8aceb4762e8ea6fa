-- uses: failure_labels
SELECT *, (dense_rank() OVER (ORDER BY failure) - 1)::INT AS label FROM failure_labels
