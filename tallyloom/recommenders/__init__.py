"""Recommenders over ``(user, item, rating)`` triplets and their evaluation.

Popularity (user mean + item offset), user-based neighbourhoods (cosine,
Jaccard, Pearson) and matrix factorisation (ALS) are fitted on seeded,
reproducible hold-out splits and compared by RMSE, MSE, MAE and coverage.
"""
