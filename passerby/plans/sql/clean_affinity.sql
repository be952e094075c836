SELECT * FROM affinity
