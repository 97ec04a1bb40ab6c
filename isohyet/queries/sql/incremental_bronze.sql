{{landed}}
