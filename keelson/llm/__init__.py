"""Operators for preparing language-model training data: filtering, near-duplicate
removal, decontamination, language identification, scoring, secrets and mixing."""
