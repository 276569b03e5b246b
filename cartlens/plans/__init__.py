"""The feature, RFM, store, training and scoring jobs as DataFrame plans."""
