"""The trace analyses.

* ``machines``    capacity histograms, availability, machine state.
* ``scheduling``  scheduling classes, evictions, failures, job and task life.
* ``recovery``    reschedules after failures.
* ``resources``   requested against used resources, usage summaries.
* ``load``        usage timelines, load at eviction time, overcommitment.
* ``approx``      sketch-based distinct counts and quantiles for huge traces.
* ``colocation``  jobs linked by sharing a machine at the same time.
* ``models``      learned eviction risk and machine load profiles.
* ``report``      all core analyses over one read of the trace.
"""
