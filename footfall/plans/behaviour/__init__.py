"""Visitor behaviour analytics: sessions, funnels, click paths, identity resolution and product affinity."""
