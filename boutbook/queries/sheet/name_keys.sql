SELECT * FROM named
