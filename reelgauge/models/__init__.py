"""Statistical models: trend lines, PCA, clustering, topic modelling and prediction."""
