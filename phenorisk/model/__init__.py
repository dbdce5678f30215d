"""The pest-risk model: training data, class balancing, random forest training and evaluation."""
