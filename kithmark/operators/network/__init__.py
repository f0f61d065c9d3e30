"""Analyses of the friendship network as a simple undirected graph.

Two distinct users are friends if either lists the other. Duplicate edges and self-loops are
ignored, and every id that owns or appears in a list is a user.
"""
