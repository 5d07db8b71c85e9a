"""Plans: named reports assembled from sources and operators.

:mod:`quire.plans.inputs` reads and ingests one input set;
:mod:`quire.plans.reports` builds every named report from a folder of
sources as a function of ``(spark, root)``; :mod:`quire.plans.runs` runs
the whole monthly reporting job and the title performance exports.
"""
