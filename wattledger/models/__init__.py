"""Random forest models for predicting job energy use: training, evaluation, explanation and promotion."""
