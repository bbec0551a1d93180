"""Generic DataFrame operators, parameterized by key, column and rule.

They know nothing about any particular entity; the breed pipeline in
``medallion.plans`` is one configuration of them.
"""
