SELECT * FROM ticks WHERE rec_type = 'T'
