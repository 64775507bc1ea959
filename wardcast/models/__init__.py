"""Multi-horizon regressors: training on the full dataset, scoring, saving and loading."""
