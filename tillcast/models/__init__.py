"""Feature preparation and models: a median baseline, regression trees and linear regression.

Models are fitted on training rows only. A fitted model has few parameters and predicts with a plain
column expression, so scoring is a narrow transformation in both batch and streaming jobs.
"""
