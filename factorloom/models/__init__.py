"""MLlib training and evaluation of models that predict the label and the forward return."""
