"""Sketch-based approximations, linked account detection and statistical models."""
