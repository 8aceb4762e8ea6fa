-- uses: _encoded_features
SELECT fold, e.* FROM _encoded_features e JOIN cv_folds ON datetime < train_end
