SELECT * FROM specialties
