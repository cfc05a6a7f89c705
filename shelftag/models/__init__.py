"""Inference, training and persistence for the prototype classifier and the stacker."""
