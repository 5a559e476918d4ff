SELECT * FROM spikes
