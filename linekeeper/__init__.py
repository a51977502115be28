"""Sync a collection agency's debtor phone records with a partner's daily service feed."""
