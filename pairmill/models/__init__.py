"""Batch inference and adapter training for language models whose vocabulary and weights are stored in tables.

``catalog`` lists the available models and adapters, and ``weights`` distributes them to tasks. ``pieces`` tokenizes
conversations, and ``recurrent`` runs one model on a batch of them within a task. The distributed jobs are in
``inference`` and ``training``; training tasks apply their updates with ``optimizer``.
"""
