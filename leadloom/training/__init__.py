"""Batch training of L1-regularized logistic regression models, and model selection studies."""
