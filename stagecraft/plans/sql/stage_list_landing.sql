SELECT name, size, md5, last_modified FROM stage_files WHERE stage = 'landing'
