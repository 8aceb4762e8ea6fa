-- uses: merge_features, failure_labels
SELECT * FROM merge_features JOIN failure_labels USING (machineid, datetime)
