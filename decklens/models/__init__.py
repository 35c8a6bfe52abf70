"""Fitted models. Every pass over the runs is distributed in Spark; only catalogue-sized parameters are collected."""
